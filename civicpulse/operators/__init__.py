"""Transformations of request data: views, cleaning, maintenance, marts, reports, series,
model fitting, scoring and audits."""
