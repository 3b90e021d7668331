"""ledgerlens: sales-invoice analytics on Apache Spark.

The library cleans raw invoice lines (keeping an audit trail of every rejected
row) and answers the questions a wholesaler asks of its sales: customer
profiles and lifetime value, monthly demand and forecasts, market-basket rules,
upsell and cross-sell recommendations, high-value propensity and
collaborative-filtering recommendations.

Every operator is a function from DataFrame to DataFrame and answers for all
customers, products or series at once; a single selection is a filter on the
result.  Job-level entry points that read tables from a folder live in
``ledgerlens.plans``.
"""

__version__ = "0.1.0"
