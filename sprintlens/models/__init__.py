"""Predictive models trained with Spark ML on the canonical tables."""
