"""Reusable DataFrame operators.

* ``split``      -- reproducible hash splits with skew-safe numbering of copies.
* ``encode``     -- category dictionaries and indicator blocks.
* ``stats``      -- one-pass correlations, descriptions and NULL counts.
* ``metrics``    -- regression fit, accuracy, confusion counts and class rates.
* ``models``     -- linear and logistic models and their terms.
* ``tuning``     -- penalty grid search with a refit of the winner.
* ``trees``      -- decision trees, forests, regression trees and rule tables.
* ``clustering`` -- k-means, SSE and silhouette without pairwise distances.
* ``recommend``  -- ALS factors, top-k lists and watch histories.
"""
