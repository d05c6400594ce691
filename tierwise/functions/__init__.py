"""Column expressions: dates, amounts, RFM metrics and scores."""
