"""Reusable DataFrame operators.

keys          duplicate-key checks that fail a job (lazily or eagerly)
joins         role joins, sentinel joins and day-keyed lookups
cooccurrence  exact distinct members per item and per item pair over
              trailing windows of days, for every day at once
counters      positive day-over-day changes of cumulative counters
topk          top-k per group without sending a whole group to one task
"""
