"""End-to-end jobs, one module per dataset.

* ``gym``         -- least-squares repetitions model and k-means segments.
* ``houses``      -- correlation screening and the tuned price model.
* ``subscribers`` -- engagement forecast and inactivity classifier.
* ``trials``      -- trial conversion trees, forest and rules.
* ``courses``     -- course popularity and ALS recommendations.
* ``tuned``       -- the split / encode / tune / refit workflow they share.

Each job function takes ``(spark, folder)``, reads the tables it needs from
``folder`` (one Parquet dataset per table) and returns a DataFrame.
"""
