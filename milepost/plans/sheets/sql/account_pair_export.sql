SELECT system_id, account_name FROM customer_accounts GROUP BY ALL
