"""Table-level jobs: silver cleansing, gold modelling, quality checks, reports,
audits and the loads that write warehouse tables."""
