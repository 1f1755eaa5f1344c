"""Fraud, repayment and spending models trained with Spark MLlib."""
