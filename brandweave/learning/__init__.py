"""Spark ML models trained on curator decisions and customer rejections."""
