"""Reusable Spark operators that the business logic is built from.

* :mod:`coverage`  -- interval coverage on a calendar grid, by signed events and runs
* :mod:`intervals` -- change points of coverage (overlaps, islands)
* :mod:`ordered`   -- exact, skew-safe positions within groups; pairs and medians
* :mod:`broadcast` -- broadcast hints behind a row-count check
* :mod:`sketches`  -- bounded-memory per-task summaries (heavy hitters, top-k)
* :mod:`checks`    -- data-quality primitives
"""
