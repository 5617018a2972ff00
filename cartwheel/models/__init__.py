"""MLlib models: implicit-feedback recommender, churn classifier, revenue regressors."""
