SELECT day AS cost_date, sum(coalesce(billing_estimated_charge_in_usd, 0)) AS cost_usd, rate, rate_source,
       cost_usd * rate AS cost_local
FROM warehouse_jobs JOIN {{_daily_rates}} ON day = (creation_time AT TIME ZONE 'America/Sao_Paulo')::DATE
GROUP BY day, rate, rate_source
