SELECT * FROM yearly_maxima WHERE year = 2018
