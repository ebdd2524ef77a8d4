"""Preparation of text, chat and vector data for model training, as Spark jobs."""
