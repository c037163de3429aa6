"""Statements and analyses composed from the operators.

* ``ledger``        - match fact rows to treasuries, decode sale and expense events
* ``prices``        - daily and monthly mean prices, price gaps
* ``balance_sheet`` - daily and month-end balance sheets and cross-treasury views
* ``income``        - monthly income statement and its parts
* ``staking``       - staking accruals under stake scenarios
* ``proforma``      - pro-forma statements and revenue analysis
* ``approx``        - sketch-based estimates for very busy treasuries
* ``refresh``       - incremental maintenance of stored statements
* ``jobs``          - one entry point per report, reading tables from a folder
"""
