"""DataFrame-to-DataFrame building blocks.

* ``cleaning``   - validation rules, typing, missing-value handling, quality report.
* ``features``   - hash and random splits, category vocabularies, one-hot layout, encoders.
* ``models``     - boosted and forest presets as saved pipelines, scoring, tree inspection.
* ``evaluation`` - RMSE, MAE, R² and MSE in one aggregate, overall or per group.
* ``forecasts``  - whole days, sale dates, per-vehicle records, export keys and payloads.
* ``reports``    - summaries per market, make and year; sketches; duplicates; latest rows.
* ``ranking``    - exact global positions without a single-task window.
"""
