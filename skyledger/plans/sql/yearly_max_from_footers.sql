SELECT year, usaf, max_temperature FROM yearly_maxima
