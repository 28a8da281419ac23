SELECT * FROM share
