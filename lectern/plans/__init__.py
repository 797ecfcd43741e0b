"""DataFrame plans of the catalogue: models, reports, history and pipelines."""
