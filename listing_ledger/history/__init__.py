"""Row builders and append loads for the download and rating history tables."""
