SELECT * FROM annual_share
