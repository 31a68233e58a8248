SELECT * FROM {risk_summary}
