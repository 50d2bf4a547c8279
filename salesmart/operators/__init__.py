"""DataFrame operators: cleaning, quality audits, RFM features, clustering, projection and reports."""
