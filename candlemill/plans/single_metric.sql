SELECT date, company, $metric FROM ($company_metrics)
