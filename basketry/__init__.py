"""basketry: market-basket analytics on Spark DataFrames.

The library mines exact frequent itemsets from baskets, derives
single-consequent association rules by confidence, and recommends to every
user the consequent of their best applicable rule.  Supporting operators
parse and validate raw basket and user text lines, profile datasets, store
models and rules, write ordered text reports and compare two runs' outputs.

Every operator is a function from DataFrames to a DataFrame; the caller owns
the SparkSession.  Sub-packages:

* ``sources``   - readers, parsers, validators and sinks (text, Parquet).
* ``functions`` - column expressions (line parsing, display formats).
* ``operators`` - mining, rules, recommendation, profiles, diffs, ordering.
* ``plans``     - end-to-end jobs and the per-folder query runners.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
