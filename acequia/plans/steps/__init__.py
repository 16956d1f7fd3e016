"""Jobs that run a single operator in isolation on the staged tables.

The jobs in ``acequia.plans`` chain many rules. Use these steps to debug an unexpected result by inspecting the
effect of one rule. Each step is also a minimal usage example of its operator.
"""
