SELECT * FROM fuel_prices
