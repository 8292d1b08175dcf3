"""ludex: game-log analytics, table profiling and forest modelling on Spark.

Modules are plain functions over DataFrames:

- ``ludex.sources``: readers and writers (tables, CSV lines, snapshot stores, model bundles).
- ``ludex.functions``: column expressions (boards, text, histogram bins).
- ``ludex.operators``: the operators themselves (replay, values, graphs, words, profiling, models).
- ``ludex.plans``: complete jobs over a folder of input tables.
- ``ludex.streaming``: Structured Streaming forms of the replay and word-game jobs.
"""

__version__ = "0.1.0"
