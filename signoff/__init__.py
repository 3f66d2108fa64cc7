"""Change-approval audit jobs on Spark.

Reads request, directory, ticket, document and task extracts, and builds the
approval readiness report, the rejection report and the checks, lookups and
roll-ups they are made of, as lazy DataFrame plans.
"""

__version__ = "0.1.0"
