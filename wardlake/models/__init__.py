"""Models trained on warehouse data: readmission risk, length of stay, risk factors and patient segments."""
