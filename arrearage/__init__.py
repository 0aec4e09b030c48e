"""Receivables and debt-collection analytics on Spark.

The package turns raw collection back-office tables (cases, invoices with free-text
descriptions, case attributes, debtors, persons, payments, promises to pay and
commission rate bands) into an invoice ageing, a positional payment match and a
monthly commission fact with detail and summary reports.

Layout:

* ``functions`` - column expressions: description parsing, date repair, money.
* ``operators`` - reusable DataFrame operators: top-1 per group, skew-safe
  numbering, positional matching, range joins.
* ``sources``   - reading the sources with their declared schemas, database
  extracts, stored tables and report outputs.
* ``plans``     - the commission stages and the reports, audits and checks
  built on them, plus one ``(spark, path)`` function per query.
* ``streaming`` - Structured Streaming versions of the payment intake, the
  daily collection totals and the description parser.
"""

from arrearage.config import DEFAULT_AS_OF, DEFAULT_CLIENT_ID, RunConfig

__all__ = ["DEFAULT_AS_OF", "DEFAULT_CLIENT_ID", "RunConfig"]
