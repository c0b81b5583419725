"""Order flows and the jobs that run them over stored tables.

* ``orders``        bronze, silver and gold as lazy DataFrame functions, the report, rejects
* ``web``           the web order expectation pipeline and its published datasets
* ``layers``        jobs that build, store, gate and reconcile the layers
* ``steps``         jobs that apply one refinement step to the whole feed
* ``stored_sales``  jobs over a stored daily sales table: checks, ranking, round trips, drift
* ``profiles``      feed profiles and sales reports
* ``incremental``   silver upserts and gold refreshed by changed days
* ``reference_sql`` DuckDB statements of the expected results, used by the tests
"""
