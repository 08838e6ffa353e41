"""Metric pipelines: pure ``DataFrame -> DataFrame`` functions, lazily planned.

Conventions shared by every operator:

- A row's day is the calendar date of ``time`` as stored.
- Category matches are exact: ``'ios'``, ``'iOS '`` and ``'Ads'`` are not ``'iOS'`` or ``'ads'``.
- Totals and splits are independent exact distinct counts; a total is never a sum of splits.
- Days without rows are absent; nothing is zero-filled.
"""
