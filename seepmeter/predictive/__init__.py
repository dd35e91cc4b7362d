"""Predictive models: churn, recovery, discount uplift, lifetimes, clustering and projections."""
