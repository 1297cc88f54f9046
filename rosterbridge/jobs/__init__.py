"""Job entry points for operators. Each takes a ``Campus`` and publishes to a ``Workspace``.

Outputs are published atomically, so any job can be safely interrupted and rerun.
"""
