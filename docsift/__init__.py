"""docsift: document ingestion and retrieval as Spark DataFrame jobs.

The package turns report files into cleaned, chunked, quality-gated text,
embeds the chunks into a vector table, answers whole tables of questions
with cosine top-k search and source-numbered prompts, and analyses the
query log and object-store change notices that such a system produces.

Layout:

* ``functions``  column expressions (cleaning, word splitting, gate rules,
  vector checks) that stay inside Spark's generated code.
* ``sources``    readers and parsers for the raw inputs (chunk JSON lines,
  query-log JSON lines, report file listings, notice tables).
* ``operators``  ``DataFrame -> DataFrame`` building blocks.
* ``plans``      whole jobs over a folder of input tables.
* ``streaming``  the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
