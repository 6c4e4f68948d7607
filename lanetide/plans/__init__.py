"""End-to-end pipelines that combine operators and models to build feature tables, forecasts and submissions."""
