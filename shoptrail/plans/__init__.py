"""Predefined analyses. Each is a function that takes ``(spark, source)`` and returns a DataFrame.

They run the operators and jobs on the shop's tables with the parameters in
:mod:`shoptrail.plans.standard`. Any data they write goes to temporary storage scoped to the
application. To persist a result or change a parameter, call the job or operator directly.
"""
