SELECT * FROM mix
