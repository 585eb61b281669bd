"""Linear regression. `linear` and `validation` fit and score in one pass; `pipelines` builds and saves MLlib models."""
