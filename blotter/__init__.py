"""blotter: incident records and mail text as Spark DataFrame jobs.

Two families of jobs live here:

* incident analytics: replay a paged JSON feed, load raw and curated
  incident tables, profile missing coordinates, report zero-filled rolling
  averages per district, and store layouts that make time-range and
  bounding-box reads cheap;
* mail preparation for language models: decode a mail tree, parse headers
  and bodies, strip forwarded headers, disclaimers and signatures, and cut
  bodies into overlapping token windows.

Every operator is a plain ``DataFrame -> DataFrame`` or ``Column -> Column``
function, so jobs compose with ``DataFrame.transform`` and stay inside
Catalyst and whole-stage code generation wherever the semantics allow.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
