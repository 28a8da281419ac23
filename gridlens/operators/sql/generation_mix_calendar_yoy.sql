SELECT c.market_id, c.year, c.month, c.fuel_type, c.pct_share,
       p.pct_share AS pct_share_prior_year, c.pct_share - p.pct_share AS yoy_change_ppts
FROM mix c LEFT JOIN mix p
  ON p.market_id = c.market_id AND p.fuel_type = c.fuel_type AND p.year = c.year - 1 AND p.month = c.month
