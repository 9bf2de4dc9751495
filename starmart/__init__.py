"""starmart: a dimensional-analytics toolkit on Spark DataFrames.

It turns normalised operational tables into a star schema with gap-free
surrogate keys, strict key lookups, rule-based pricing and integrity checks;
answers grouped reports over the star; exports the star as JSON documents and
queries stored documents by key or by field.

Sub-packages:

* ``sources``   -- declared schemas, table readers and writers, document I/O.
* ``functions`` -- Column-level helpers (label decoding, first-match rules,
  money rounding, date and JSON formatting, lenient text comparison).
* ``operators`` -- general DataFrame operators: staging and filters, surrogate
  keys and lookups, integrity checks, star joins and aggregation, document
  views and selectors, version collapsing, graph algorithms.
* ``plans``     -- the audience-voting data mart composed from the operators:
  dimension and fact loads, the star build, reports and audits.
* ``streaming`` -- Structured Streaming jobs over the arriving vote feed.
"""

__version__ = "0.1.0"
