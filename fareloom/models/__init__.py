"""Scoring, forecasting and recommendation models for planning mailings."""
