"""Structured Streaming jobs over the feeds and uploads.

Messages can arrive days late, duplicated or out of order, and none may be lost. The jobs therefore use no
watermarks, and the final tables are independent of arrival order and micro-batch size.
"""
