SELECT * FROM five_nearest
