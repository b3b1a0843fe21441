"""DataFrame -> DataFrame operators: line parsing and validation, record
scoring, cleaning, clustering and reports.  Column names are parameters where
the rule does not depend on the vehicle layout."""
