"""cartwheel: retail analytics on Spark.

Cleans raw marketplace extracts (orders, order lines, customers, clickstream) into typed
silver tables, derives gold features (customer recency/frequency/spend, a weighted
person-product matrix, weekly sales), trains MLlib models (implicit ALS recommender,
gradient-boosted churn classifier and revenue regressor) and answers the reporting
questions built on top of them.  Every operator takes and returns DataFrames so that
Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
