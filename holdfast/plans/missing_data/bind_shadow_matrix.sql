SELECT
    *,
    if(customer_id IS NULL, 'Missing', 'Not Missing') AS customer_id_na,
    if(age IS NULL OR isnan(age), 'Missing', 'Not Missing') AS age_na,
    if(monthly_charge IS NULL OR isnan(monthly_charge), 'Missing', 'Not Missing') AS monthly_charge_na,
    if(contract_type IS NULL, 'Missing', 'Not Missing') AS contract_type_na,
    if(churned IS NULL, 'Missing', 'Not Missing') AS churned_na
FROM intake_forms
