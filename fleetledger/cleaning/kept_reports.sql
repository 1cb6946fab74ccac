SELECT * FROM {{screened_reports}} WHERE outcome = 'kept'
