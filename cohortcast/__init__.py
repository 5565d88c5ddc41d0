"""Predict which pupils are at risk of failing a writing exam, across all school boards, with Spark."""
