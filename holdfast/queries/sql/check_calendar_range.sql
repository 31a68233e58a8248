SELECT * FROM raw_transactions WHERE year(transaction_date) NOT BETWEEN 2024 AND 2027
