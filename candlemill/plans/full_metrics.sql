SELECT date, company, m.open_price, m.high_price, m.low_price, m.close_price, m.volume, b.dividends, b.stock_splits,
       m.* EXCLUDE (date, company, open_price, high_price, low_price, close_price, volume)
FROM ($company_metrics) m JOIN ($company_bars) b USING (date, company)
