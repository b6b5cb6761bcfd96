"""Incremental CRM record synchronisation on Spark.

Extract the records changed since a checkpoint, normalise and land them,
merge them into application tables by key, keep a cross-reference from
application objects to CRM ids, and reconcile what each run did.
"""

__version__ = "0.1.0"
