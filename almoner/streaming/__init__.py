"""Structured Streaming jobs that incrementally update results as gifts and email events arrive.

Gifts can be entered years late and email events re-synced weeks later, so no job uses a watermark. Late data is
never dropped, and results are independent of arrival order and batch size.
"""
