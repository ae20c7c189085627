SELECT date, company, open_price, high_price, low_price, close_price, volume
FROM ($company_bars) ANTI JOIN ($stored_by_day) USING (company, date)
