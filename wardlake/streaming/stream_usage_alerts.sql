FROM {{usage_alerts}}
