"""Column expressions shared by all layers. They use only built-in functions and run in the JVM.

Long expressions are written as SQL strings, which take one JVM call instead of one per operator.
"""
