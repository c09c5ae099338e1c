SELECT * FROM yearly_maxima WHERE year BETWEEN 2016 AND 2018
