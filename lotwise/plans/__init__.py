"""Jobs and models: landing, ledger, sales, parties, marts, segmentation and reports."""
