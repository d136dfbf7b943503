"""bidscope: Spark jobs for mobile-advertising bid logs.

Load raw logs into typed tables, report request, bid, impression, click and
spend figures by dimension, tag events into audience profiles, merge device
identities with connected components and derive business districts and
point-of-interest counts from reverse-geocoder replies.
"""
