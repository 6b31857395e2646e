"""clickwise: e-commerce clickstream analytics on Spark DataFrames.

The library answers two families of questions about a site's user-action log:
which product categories lead by clicks, orders and payments, and how often
one page is directly followed by another inside a session.  Every analysis
is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst plans it and the JVM runs it.

Subpackages:

* ``functions``  - column expressions shared by all analyses (id lists,
  behaviours, strict integer parsing, ranking helpers, number formatting).
* ``sources``    - reading the raw text log and the typed action table.
* ``operators``  - the analyses themselves.
* ``plans``      - ready-made jobs that read a folder of tables and run one
  analysis end to end.
* ``streaming``  - the incremental versions of the main jobs.
* ``sinks``      - text reports and table writers.
"""

__version__ = "0.1.0"
