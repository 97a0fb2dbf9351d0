"""Firewall threat analytics and video frame tagging as Spark jobs.

Sub-packages:

* ``functions`` - column expressions shared by batch and streaming code.
* ``sources`` - readers and writers: landing JSON, stored tables, bookmarks.
* ``operators`` - DataFrame-to-DataFrame transformations (flatten, validate,
  enrich, aggregate, report, frame analytics, graph and model jobs).
* ``streaming`` - Structured Streaming jobs.
* ``plans`` - end-to-end jobs that chain the operators over stored tables.
"""
