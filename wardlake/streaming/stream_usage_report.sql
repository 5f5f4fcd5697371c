FROM {{usage_report}}
