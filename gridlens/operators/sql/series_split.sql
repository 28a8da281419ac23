SELECT s.market_id, s.month_date, s.renewable_pct,
       CASE WHEN s.month_date <= DATE '2022-12-01' THEN 'train' ELSE 'test' END AS part,
       (st.nulls = 0 AND st.n >= 24 AND date_diff('month', st.first, st.last) + 1 = st.n) AS series_ok
FROM share s JOIN (SELECT market_id, count(*) AS n, min(month_date) AS first, max(month_date) AS last,
                          count(*) FILTER (renewable_pct IS NULL) AS nulls FROM share GROUP BY market_id) st USING (market_id)
