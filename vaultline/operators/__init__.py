"""DataFrame-to-DataFrame operators: staging, fact, marts, reports and checks."""
