"""Inpatient stays, the readmission mart and the analyses built on them."""
