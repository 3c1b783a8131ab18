"""keyward: access-control analytics on Spark.

Given the tables of a login and role-based permission service (accounts, roles,
permissions, grants, login sessions, a request log and an authentication event
stream), keyward answers who can do what and why, replays and decides whole
request logs, audits accounts and sessions, validates incoming commands and
applies bulk changes, all as Spark DataFrame plans.
"""

__version__ = "0.1.0"
